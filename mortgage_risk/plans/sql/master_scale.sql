SELECT
    unnest(range(2, 18))::INT AS grade,
    unnest([0.04, 0.09, 0.15, 0.23, 0.38, 0.73, 1.42, 2.25, 3.21, 4.29, 5.61, 11.18, 27.89, 46,
            60.86, 99.99])::DOUBLE AS bound,
    unnest([0.03, 0.07, 0.13, 0.19, 0.30, 0.49, 1.10, 1.85, 2.75, 3.75, 4.91, 6.43, 19.45, 40,
            52.92, 70])::DOUBLE AS pd
