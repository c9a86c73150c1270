-- Each name's profile share over all captures whose profile has it.
SELECT name, count(*) AS n_captures, avg(incl) AS mean_incl, min(incl) AS min_incl, max(incl) AS max_incl,
       avg(excl) AS mean_excl, min(excl) AS min_excl, max(excl) AS max_excl
FROM (__ZONE_PROFILE__) GROUP BY name
