-- Which of the four report tables each capture holds.
WITH c AS (SELECT capture_id, type = 'table' AS t,
                  translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS n FROM capture_catalog),
g AS (SELECT capture_id, bool_or(t AND n = 'tmzones') AS has_zones, bool_or(t AND n = 'tmexpandedtext') AS has_texts,
             bool_or(t AND n = 'tmticks') AS has_ticks, bool_or(t AND n = 'tmsessioninfo') AS has_session
      FROM c GROUP BY 1)
SELECT *, has_zones AND has_texts AND has_ticks AND has_session AS usable FROM g
