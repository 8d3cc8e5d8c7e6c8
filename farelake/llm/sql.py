"""DuckDB reference queries that independently validate the SQL-expressible corpus query logic."""

REPETITION_BASE_MEASURES = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10))
                     IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
        FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                         ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
        QUALIFY count(*) OVER ahead = 8),
    repeated AS (
        SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY 1)
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)"""

URL_RULE_VERDICTS = """
    WITH rules (verdict, domain, prefix) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
               ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'),
               ('block', 'com', '/de/')),
    parsed AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, verdict
    FROM parsed
    LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain))
                   AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1"""

WARC_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha1(coalesce(html, '')) AS payload_digest
        FROM pages),
    referring AS (
        SELECT *, CASE WHEN payload_bytes >= 1000
                       THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
                  END AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
           IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
           NULL::VARCHAR AS problem
    FROM referring"""

_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
    WITH items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT DISTINCT item_id, array_to_string(words[first:first + 12], ' ') AS passage,
               least(len(words), 13) AS size
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS first FROM items)
        WHERE len(words) > 0),
    split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    ahead AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place
                                ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
        FROM placed),
    passages AS (
        SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS passage
        FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)),
    hits AS (
        SELECT doc_id, count(DISTINCT hit) AS n_hit,
               list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
        FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
              FROM passages JOIN windows USING (passage, size))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(len(item_ids), 0) AS n_items,
           sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
           coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
    FROM split LEFT JOIN hits USING (doc_id)"""
