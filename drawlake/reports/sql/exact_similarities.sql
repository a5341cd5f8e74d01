-- The true similarity of every two files that share a draw.
WITH held AS (
    SELECT DISTINCT file_id, draw_date,
           [winning_number_1, winning_number_2, winning_number_3, winning_number_4, winning_number_5, winning_number_6] AS numbers
    FROM storable_lines
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS draws FROM held
)
SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) / (a.draws + b.draws - count(*)) AS similarity
FROM sized a JOIN sized b ON a.draw_date = b.draw_date AND a.numbers = b.numbers AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.draws, b.draws
