-- uses: owner_versions
WITH RECURSIVE handles AS (
    SELECT owner_id, 'email ' || email AS handle FROM owner_versions WHERE email <> ''
    UNION SELECT owner_id, 'name ' || username
    FROM owner_versions WHERE replace(username, ' ', '') <> ''
), reachable(owner_id, other) AS (
    SELECT owner_id, owner_id FROM owner_versions
    UNION
    SELECT r.owner_id, b.owner_id
    FROM reachable r JOIN handles a ON a.owner_id = r.other JOIN handles b USING (handle)
)
SELECT owner_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY owner_id
