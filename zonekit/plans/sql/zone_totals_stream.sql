-- Final totals per capture and name once every zone has arrived.
SELECT capture_id, fullname, time FROM (__ZONE_TOTALS__)
