-- Every stored row with its day, which is null unless the date is a real YYYY-MM-DD.
SELECT *,
       CASE WHEN regexp_full_match(draw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND draw_date >= '0001'
            THEN try_cast(draw_date AS DATE) END AS draw_day
FROM stored_draws
