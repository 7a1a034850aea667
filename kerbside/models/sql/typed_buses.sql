-- uses: feed_buses
SELECT *,
       try_cast(regexp_replace(
           regexp_extract(bus ->> 'EstimatedArrival',
               '^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$'),
           '^(.{16})([Z+-])', '\1:00\2') AS timestamptz) AS estimated_arrival,
       try_cast(regexp_extract(bus ->> 'Monitored', '^[+-]?\d+$') AS int) AS monitored,
       try_cast(regexp_extract(bus ->> 'Latitude', '^[+-]?[\d.]+([eE][+-]?\d+)?$') AS double) AS latitude,
       try_cast(regexp_extract(bus ->> 'Longitude', '^[+-]?[\d.]+([eE][+-]?\d+)?$') AS double) AS longitude,
       try_cast(regexp_extract(bus ->> 'VisitNumber', '^[+-]?\d+$') AS smallint) AS visit_number
FROM feed_buses
