-- Catalogue subjects never scheduled, and scheduled subjects missing from the catalogue (folded keys).
WITH sl AS (SELECT lower(trim(subject_id)) i, lower(trim(semester)) s, lower(trim(department)) d, count(*) n
            FROM timetable_slots WHERE subject_id IS NOT NULL GROUP BY 1, 2, 3),
cat AS (SELECT DISTINCT lower(trim(subject_id)) i, lower(trim(semester)) s, lower(trim(department)) d FROM subjects)
SELECT 'unscheduled' AS kind, i, s, d, 0 AS slots FROM cat WHERE (i, s, d) NOT IN (SELECT (i, s, d) FROM sl)
UNION ALL
SELECT 'uncatalogued', i, s, d, n FROM sl WHERE (i, s, d) NOT IN (SELECT (i, s, d) FROM cat)
