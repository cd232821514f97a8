WITH named AS (
    SELECT DISTINCT *, left(replace(replace(url, 'https://', ''), '/', '_'), 100) || '.html' AS source_file
    FROM proxy_captures
    WHERE contains(url, shop_domain) AND contains(content_type, 'text/html')
)
SELECT supermarket, extracted_date, source_file, seq, url,
       octet_length(coalesce(body, ''::BLOB)) AS body_bytes, md5(coalesce(body, ''::BLOB)) AS body_md5,
       count(*) OVER same_file AS responses
FROM named
WINDOW same_file AS (PARTITION BY supermarket, extracted_date, source_file)
QUALIFY seq = max(seq) OVER same_file
