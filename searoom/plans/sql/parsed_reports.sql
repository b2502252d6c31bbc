-- Raw reports with their time read strictly, and with non-finite numbers as null.
SELECT * REPLACE (
           if(isfinite(latitude), latitude, NULL) AS latitude,
           if(isfinite(longitude), longitude, NULL) AS longitude,
           if(isfinite(sog), sog, NULL) AS sog,
           if(isfinite(cog), cog, NULL) AS cog),
       if(regexp_full_match(ts_text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d'),
          try_strptime(ts_text, '%d/%m/%Y %H:%M:%S'), NULL) AS ts
FROM ais_reports
