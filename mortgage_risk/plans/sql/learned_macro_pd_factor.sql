WITH inflows AS (
    SELECT pool_cut_off_date AS scenario_date,
        count(*) FILTER (streak = 1) / nullif(count(*) FILTER (t.current_balance > 0), 0) AS inflow
    FROM esma_tape_load t LEFT JOIN arrears_list_b USING (pool_cut_off_date, loan_identifier)
    WHERE pool_cut_off_date > (SELECT min(pool_cut_off_date) FROM esma_tape_load)
    GROUP BY ALL
), fit AS (
    SELECT count(*) AS months, var_pop(d_ur) AS uu, var_pop(d_ir) AS ii,
        covar_pop(d_ur, d_ir) AS ui, covar_pop(d_ur, ln(inflow)) AS uy,
        covar_pop(d_ir, ln(inflow)) AS iy,
        if(uu * ii - ui * ui > 1e-12 * avg(d_ur ^ 2) * avg(d_ir ^ 2), uu * ii - ui * ui, NULL)
            AS det,
        (ii * uy - ui * iy) / det AS a, (uu * iy - ui * uy) / det AS b,
        avg(ln(inflow)) - a * avg(d_ur) - b * avg(d_ir) AS c
    FROM inflows JOIN macro_input_load USING (scenario_date)
    WHERE inflow > 0 AND d_ur IS NOT NULL AND d_ir IS NOT NULL
)
SELECT unnest(['constant', 'd_ur', 'd_ir']) AS term, unnest([c, a, b]) AS coefficient, months
FROM fit
