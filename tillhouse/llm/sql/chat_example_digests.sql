-- Over a table "turns". Every assistant turn ends an example, and so does a conversation's last turn.
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM turns
), measured AS (
    SELECT *,
        row_number() OVER so_far AS place,
        count(*) OVER (PARTITION BY conv_id) AS last_place,
        sum(
            length('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10))
            + len(regexp_extract_all(text, '<\\*\|(im_start|im_end|endoftext)\|>'))
        ) OVER so_far AS chars
    FROM filled
    WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING)
)
SELECT
    conv_id,
    count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    coalesce(sum(length(text)) FILTER (role = 'assistant'), 0)::BIGINT AS loss_chars,
    sha256(coalesce(string_agg(text, '' ORDER BY place) FILTER (role = 'assistant'), '')) AS loss_sha256,
    (sum(chars) FILTER (role = 'assistant' OR place = last_place))::BIGINT AS formatted_chars,
    count(*) FILTER (role = 'assistant' OR place = last_place) AS n_examples
FROM measured
GROUP BY conv_id
