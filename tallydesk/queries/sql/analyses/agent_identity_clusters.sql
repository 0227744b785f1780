WITH RECURSIVE uses AS (
    SELECT DISTINCT
        agent_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT agent_id, email FROM agents UNION SELECT agent_id, email FROM agent_syncs)
    WHERE agent_id IS NOT NULL
), reachable (agent_id, other_id) AS (
    SELECT agent_id, agent_id FROM uses
    UNION
    SELECT reachable.agent_id, far.agent_id
    FROM reachable
    JOIN uses AS near ON near.agent_id = reachable.other_id AND contains(near.address, '@')
    JOIN uses AS far ON far.address = near.address
)
SELECT agent_id, min(other_id) AS person_id, count(*) AS id_count
FROM reachable
GROUP BY agent_id
