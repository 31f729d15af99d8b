-- Each message with its payload as `object`, which is null unless it is one valid JSON object.
SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
FROM app_topic
