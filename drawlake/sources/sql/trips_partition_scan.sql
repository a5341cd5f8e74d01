SELECT store_and_fwd_flag, count(*) AS trips, sum(trip_distance::DOUBLE) AS total_distance,
       sum(fare_amount) AS total_fare
FROM taxi_trips WHERE vendor_id = 2
GROUP BY store_and_fwd_flag
