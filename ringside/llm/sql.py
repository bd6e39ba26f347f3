"""DuckDB reference SQL for two of the queries. Both compare all pairs and are for tests only."""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON links.vec_id = reachable.other
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reachable
GROUP BY vec_id
"""

FORMATTED_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, sha256(text)) AS n,
        [
            replace(replace(said, '<|im_start|>', '<\\|im_start|>'), '<|im_end|>', '<\\|im_end|>')
            FOR said IN [translate(role, chr(13) || chr(10), '  '), text]
        ] AS escaped,
        '<|im_start|>' || escaped[1] || chr(10) AS opening,
        escaped[2] || '<|im_end|>' || chr(10) AS body
    FROM turns
), wholes AS (
    SELECT conv_id, list([role, text] ORDER BY n) AS said FROM numbered GROUP BY conv_id
), snapshots AS (
    SELECT a.conv_id
    FROM wholes a JOIN wholes b ON a.said[1] = b.said[1]
    WHERE a.said = b.said[:len(a.said)] AND (len(b.said) > len(a.said) OR b.conv_id < a.conv_id)
), placed AS (
    SELECT
        *,
        0::BIGINT AS part,
        sum(length(opening || body)) OVER (PARTITION BY conv_id, part ORDER BY n)::BIGINT AS stop
    FROM numbered ANTI JOIN snapshots USING (conv_id)
)
SELECT
    conv_id,
    part,
    count(*) AS n_turns,
    string_agg(opening || body, '' ORDER BY n) AS text,
    coalesce(
        list({'start': stop - length(body), 'end': stop} ORDER BY n) FILTER (role = 'assistant'), []
    ) AS trained_spans
FROM placed
GROUP BY conv_id, part
"""
