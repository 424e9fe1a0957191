-- Each page's record in a web archive: the first page with a payload is its response, and the others revisit it.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS sha1,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
    -- Each ten hex digits give eight characters of five bits.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (CAST('0x' || substr(sha1, 1 + n // 8 * 10, 10) AS BIGINT) >> (35 - n % 8 * 5) & 31)]
        FOR n IN range(32)], '') AS payload_digest,
    IF(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
