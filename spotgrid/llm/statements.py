"""What some of the corpus queries must return, in plain DuckDB SQL over views of the tables.

The statements compare every pair and try every rule, which makes them an independent check.
"""

EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS other_id FROM usable one JOIN usable other USING (label)
    WHERE one.vec_id != other.vec_id AND CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.93 END
), reached AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT links.vec_id, reached_id FROM links JOIN reached ON other_id = reached.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(reached_id) AS component_id, vec_id = min(reached_id) AS kept
FROM reached GROUP BY vec_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id,
           payload_bytes >= 1000 AND page_id < last_id AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN last_id END AS refers_to
FROM payloads
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' end ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS times FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token
), totals AS (
    SELECT coalesce(sum(times), 0)::BIGINT AS train_tokens, count(*) AS words FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(times) AS n_known, train_tokens,
       sum(log10((coalesce(times, 0) + 1) / (train_tokens + words + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, train_tokens
"""

QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[place:place + 4], ' ')
                   FOR place IN range(1, len(words) - 3)]) AS wording
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS places FROM repeated, range(5) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
