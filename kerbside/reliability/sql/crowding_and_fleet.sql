-- uses: stg_arrivals
SELECT service_no,
       CASE WHEN clock BETWEEN '06:30' AND '08:30' THEN 'AM peak' WHEN clock BETWEEN '08:31'
           AND '16:59' THEN 'AM off-peak'
            WHEN clock BETWEEN '17:00' AND '19:00' THEN 'PM peak' ELSE 'PM off-peak' END AS period,
       count(*) AS n_predictions, avg((crowd_level = 'SEA')::int) AS seated_share,
       avg((crowd_level = 'SDA')::int) AS standing_share, avg((crowd_level = 'LSD')::int) AS packed_share,
       avg((bus_type = 'DD')::int) AS double_deck_share, avg(is_wheelchair_ok::int) AS wheelchair_share
FROM (SELECT *, (make_timestamp(epoch_us(estimated_arrival)) + INTERVAL 8 HOUR)::time AS clock FROM stg_arrivals)
WHERE slot = 1 AND service_no IS NOT NULL AND is_monitored
GROUP BY ALL
