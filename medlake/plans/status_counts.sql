-- Shift professionals looked up in the staff registry: all, found and not found.
WITH asked AS (
    SELECT DISTINCT tipdocidenpercod, perasisdocidennum FROM shifts
    WHERE tipdocidenpercod IS NOT NULL AND perasisdocidennum IS NOT NULL
),
r AS (
    SELECT a.*, EXISTS (SELECT 1 FROM staff p WHERE p.tipdocidenpercod = a.tipdocidenpercod
                                              AND p.perasisdocidennum = a.perasisdocidennum) AS found
    FROM asked a
)
SELECT count(*) AS total, count(*) FILTER (WHERE found) AS successful,
       count(*) FILTER (WHERE NOT found) AS failed
FROM r
