"""DuckDB SQL reference implementations of selected jobs, used by tests to validate job output."""

_WORDS_SQL = r"coalesce(regexp_extract_all({}, '[^\x20\x09-\x0D]+'), [])"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL)} AS words FROM documents),
sets AS (
    SELECT doc_id, list_sort(list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, least(len(words), greatest(len(words) - 4, 1)) + 1)
    ])) AS shingles
    FROM texts
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS set_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY 1) USING (doc_id)
"""

LINE_DEDUP_SQL = r"""
WITH pages AS (SELECT *, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT *, trim(line, E' \t\r') AS bare
    FROM (SELECT doc_id, source, unnest(lines) AS line FROM pages)
),
boilerplate AS (
    SELECT source, bare FROM lines WHERE bare <> '' GROUP BY source, bare
    HAVING count(DISTINCT doc_id) >= 3 AND 10 * count(DISTINCT doc_id)
        > (SELECT count(*) FROM documents WHERE source IS NOT DISTINCT FROM lines.source)
),
sites AS (SELECT source AS site, list(bare) AS repeated FROM boilerplate GROUP BY source),
cleaned AS (
    SELECT *, [
        line FOR line IN lines IF NOT list_contains(coalesce(repeated, []), trim(line, E' \t\r'))
    ] AS kept
    FROM pages LEFT JOIN sites ON source IS NOT DISTINCT FROM site
)
SELECT doc_id, source, if(len(kept) = 0, '', array_to_string(kept, chr(10))) AS text,
    coalesce(len(lines), 0)::INTEGER AS n_lines,
    coalesce(len(lines) - len(kept), 0)::INTEGER AS n_dropped
FROM cleaned
"""

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, md5(string_agg(word, ' ') OVER ahead), NULL) AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeated FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

LICENSE_NAME_SCAN_SQL = rf"""
WITH texts AS (
    SELECT doc_id,
        coalesce(regexp_extract_all({_LOWERCASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM documents
),
names(label, phrase) AS (
    VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']),
        ('gpl', ['general', 'public', 'license'])
),
places AS (
    SELECT doc_id, label, unnest([
        i FOR i IN range(len(words)) IF words[i + 1] = phrase[1] AND words[i + 2] = phrase[2]
            AND (len(phrase) = 2 OR words[i + 3] = phrase[3])
    ]) AS place
    FROM texts JOIN names ON list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
