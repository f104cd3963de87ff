-- Id, latitude and longitude of every station row.
SELECT id, latitude, longitude FROM cycle_stations
