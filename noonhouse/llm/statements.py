"""DuckDB SQL for the corpus query columns that do not depend on a trained model."""

PERSONAL_DATA_COUNTS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
matches AS (
    SELECT
        doc_id,
        regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS emails,
        regexp_extract_all(text, '[0-9]+(\.[0-9]+){3}') AS ips,
        [regexp_extract_all(reverse(card), '[0-9]')::INTEGER[]
            FOR card IN regexp_extract_all(text, '[0-9]([ -]?[0-9])+')] AS cards,
        [regexp_extract_all(phone, '[0-9]')
            FOR phone IN regexp_extract_all(text, '\+[0-9][ ().0-9-]+[0-9]')] AS phones
    FROM texts
)
SELECT
    doc_id,
    len(emails) AS n_email,
    len([ip FOR ip IN ips IF list_max(string_split(ip, '.')::DOUBLE[]) <= 255]) AS n_ip,
    len([card FOR card IN cards IF len(card) BETWEEN 16 AND 19 AND list_sum(list_transform(
        card, lambda digit, place: if(place % 2 = 1, digit, 2 * digit % 10 + digit // 5)
    )) % 10 = 0]) AS n_card,
    len([phone FOR phone IN phones IF len(phone) BETWEEN 8 AND 15]) AS n_phone
FROM matches
"""

SECRET_COUNTS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT
    doc_id,
    len([found FOR found IN regexp_extract_all(
        text, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([\w+/.=-]+)', 1
    ) IF length(found) >= 6]) AS n_assign,
    len([found FOR found IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(found) >= 20])
        AS n_access,
    len([found FOR found IN regexp_extract_all(text, '[0-9a-f]+') IF length(found) >= 24]) AS n_hex
FROM texts
"""

# DuckDB has no CRC-32, so the ids excluded from training are supplied in the ``held_out`` view.
UNIGRAM_SCORES_SQL = r"""
WITH texts AS (
    SELECT
        doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
),
tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS seen FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY 1)
SELECT
    doc_id,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""
