SELECT unnest(['batch', 'stream']) AS run_mode, record_id, len(numbers)::INTEGER AS number_count,
       if(len(numbers) = 0, 0, list_sum(numbers))::BIGINT AS number_sum,
       array_to_string(numbers, ',') AS sorted_numbers
FROM (SELECT record_id, list_sort([n FOR n IN winning_numbers IF n IS NOT NULL]) AS numbers FROM draw_records)
