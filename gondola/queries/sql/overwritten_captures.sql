WITH addresses AS (
    SELECT supermarket, extracted_date, url, max(seq) AS seq,
           left(replace(replace(url, 'https://', ''), '/', '_'), 100) || '.html' AS source_file
    FROM proxy_captures
    WHERE contains(url, shop_domain) AND contains(content_type, 'text/html')
    GROUP BY supermarket, extracted_date, url
)
SELECT *, arg_max(url, seq) OVER same_file AS kept_url, max(seq) OVER same_file AS kept_seq
FROM addresses
WINDOW same_file AS (PARTITION BY supermarket, extracted_date, source_file)
QUALIFY seq < kept_seq
