-- The search responses that can be used, with their parsed document.
WITH parsed AS (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document FROM issue_pages)
SELECT * FROM parsed WHERE http_status = 200 AND json_type(document, '$.issues') = 'ARRAY'
