SELECT page_id, payload_bytes, payload_digest,
       if(original IS DISTINCT FROM page_id AND payload_bytes >= 1000, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to, url
FROM (SELECT page_id, url, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
             max(page_id) OVER (PARTITION BY payload) AS original
      FROM (SELECT page_id, url, coalesce(html, '') AS payload FROM pages))
