WITH drawn AS (
    SELECT *, len(units) AS n, [('0x' || substr(digest, 1 + 8 * place, 8))::BIGINT FOR place IN range(4)] AS draws
    FROM (
        SELECT doc_id, coalesce(text, '') AS whole, sha256('42:' || doc_id) AS digest,
               regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units
        FROM documents
    )
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS a, greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS b,
           coalesce(array_to_string(units[1:a], ''), '') AS prefix,
           coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
           coalesce(array_to_string(units[b + 1:n], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
                WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
