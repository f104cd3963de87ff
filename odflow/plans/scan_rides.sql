-- The two station ids of every hire.
SELECT start_station_id, end_station_id FROM cycle_hire
