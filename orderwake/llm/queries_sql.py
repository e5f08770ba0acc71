"""DuckDB equivalents of the ``queries`` that can be expressed in SQL."""

URL_VERDICTS = """
    WITH rules(name, start, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
            ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
    urls AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages)
    SELECT page_id, host, path, name || start AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || name) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(name || start) DESC) = 1"""

EXACT_COPIES = """
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))"""

NEAR_COPIES = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
            FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * overlap >= 80 * (a.n_shingles + b.n_shingles - overlap)),
    reached(doc_id, member) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON member = one)
    SELECT doc_id, n_shingles, min(member) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""
