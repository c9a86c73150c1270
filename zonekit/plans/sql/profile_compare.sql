-- Profiles of the smallest and largest capture id compared per name.
WITH p AS (__ZONE_PROFILE__),
ids AS (SELECT min(capture_id) AS base, max(capture_id) AS test FROM zones),
b AS (SELECT name, excl AS base_excl, incl AS base_incl FROM p, ids WHERE p.capture_id = ids.base),
s AS (SELECT name, excl AS test_excl, incl AS test_incl FROM p, ids WHERE p.capture_id = ids.test)
SELECT coalesce(b.name, s.name) AS name, base_excl, base_incl, test_excl, test_incl,
       test_excl - base_excl AS d_excl, test_incl - base_incl AS d_incl
FROM b FULL JOIN s ON b.name = s.name
