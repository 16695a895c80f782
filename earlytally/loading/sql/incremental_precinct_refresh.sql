WITH newest AS (SELECT * FROM {complete_snapshots} QUALIFY snapshot_id = max(snapshot_id) OVER ()),
reports AS (SELECT * FROM {snapshot_precincts}),
stored_rows AS (
    SELECT * EXCLUDE (snapshot_id) FROM reports WHERE snapshot_id = (SELECT previous_id FROM newest)
),
new_rows AS (SELECT * EXCLUDE (snapshot_id) FROM reports SEMI JOIN newest USING (snapshot_id)),
actions AS (
    SELECT 'unchanged' AS MergeAction, * FROM (FROM new_rows INTERSECT FROM stored_rows)
    UNION ALL
    SELECT if(s.VotedCount IS NULL, 'insert', 'update'), n.*
    FROM (FROM new_rows EXCEPT FROM stored_rows) AS n
    LEFT JOIN stored_rows AS s
        ON s.CountyName IS NOT DISTINCT FROM n.CountyName
        AND s.PrecinctName IS NOT DISTINCT FROM n.PrecinctName
    UNION ALL
    SELECT 'delete', s.*
    FROM stored_rows AS s
    ANTI JOIN new_rows AS n
        ON s.CountyName IS NOT DISTINCT FROM n.CountyName
        AND s.PrecinctName IS NOT DISTINCT FROM n.PrecinctName
)
SELECT CountyName, PrecinctName, * EXCLUDE (CountyName, PrecinctName) FROM actions
