-- What reading the archives back must give. Base32 spells the 160 bits of a SHA-1 digest in groups of five.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id,
       strlen(html) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * n + 1, 5))::INTEGER + 1] FOR n IN range(32)
       ], '') AS payload_digest,
       IF(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM payloads
