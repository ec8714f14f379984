-- Trips, passengers and money by pickup day, taxi type and payment name.
-- uses: report_inputs
SELECT
    pickup_datetime::DATE AS pickup_date,
    taxi_type,
    payment_type_name,
    count(*) AS trip_count,
    sum(passengers)::DOUBLE AS total_passengers,
    sum(miles)::DOUBLE / count(miles) AS avg_trip_distance,
    sum(fare)::DOUBLE AS total_fare,
    sum(tip)::DOUBLE AS total_tips,
    sum(total)::DOUBLE AS total_revenue,
    sum(fare)::DOUBLE / count(fare) AS avg_fare
FROM report_inputs
GROUP BY ALL
