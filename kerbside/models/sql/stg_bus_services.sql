-- uses: network_records
WITH records AS (
    SELECT *, try_cast(record AS map(varchar, varchar)) AS r FROM network_records WHERE dataset = 'BusServices'
), pieces AS (
    SELECT *, [string_split(nullif(f, '00-00'), '-')
               FOR f IN [r.AM_Peak_Freq, r.AM_Offpeak_Freq, r.PM_Peak_Freq, r.PM_Offpeak_Freq]] AS ranges
    FROM records
), bounds AS (
    SELECT *,
           [try_cast(regexp_extract(p[1], '^\+?\d+$') AS int) FOR p IN ranges] AS low,
           [try_cast(regexp_extract(coalesce(nullif(p[2], ''), p[1]), '^\+?\d+$') AS int) FOR p IN ranges] AS high
    FROM pieces
)
SELECT r.ServiceNo AS service_no, try_cast(regexp_extract(r.Direction, '^[+-]?\d+$') AS int) AS direction,
       r.Operator AS operator, r.Category AS category,
       r.OriginCode AS origin_code, r.DestinationCode AS destination_code,
       low[1] AS am_peak_freq_min, high[1] AS am_peak_freq_max,
       low[2] AS am_offpeak_freq_min, high[2] AS am_offpeak_freq_max,
       low[3] AS pm_peak_freq_min, high[3] AS pm_peak_freq_max,
       low[4] AS pm_offpeak_freq_min, high[4] AS pm_offpeak_freq_max,
       loaded_at
FROM bounds
