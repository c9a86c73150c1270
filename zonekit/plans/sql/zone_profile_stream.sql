-- Final profile once every zone has arrived: the batch profile.
SELECT * FROM (__ZONE_PROFILE__)
