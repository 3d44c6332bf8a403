"""DuckDB reference queries for testing the parts of the corpus queries that SQL can express."""

BASE_QUALITY_COUNTS = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
                AS lines
        FROM documents
    ),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ),
    windows AS (
        SELECT doc_id, place,
            list(word) OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
            ) AS five
        FROM places
    ),
    repeats AS (
        SELECT doc_id, place FROM windows WHERE len(five) = 5
        QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n_covered
        FROM repeats, range(5) AS steps(step) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
"""

URL_VERDICTS = """
    WITH rules(verdict, rule_host, rule_path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
            ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    ),
    parts AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule, verdict
    FROM parts LEFT JOIN rules
        ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC
"""
