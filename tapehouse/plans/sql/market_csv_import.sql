WITH file_lines AS (
    SELECT file_id, dataset, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line
    FROM market_files
    WHERE dataset IN ('company_info', 'market_index', 'stock_prices')
),
split AS (
    SELECT file_id, dataset, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM file_lines
    WHERE trim(line, ' ') <> ''
),
texts AS (
    SELECT file_id, dataset, len(fields) = if(dataset = 'stock_prices', 3, 2) AS complete,
        CASE WHEN dataset <> 'company_info' THEN fields[1] END AS time_text,
        CASE dataset WHEN 'company_info' THEN fields[1] WHEN 'stock_prices' THEN fields[2] END
            AS ticker_text,
        CASE WHEN dataset = 'company_info' THEN fields[2] END AS name_text,
        CASE WHEN dataset <> 'company_info' THEN fields[-1] END AS number_text
    FROM split
)
SELECT file_id, dataset,
    complete
        AND (time_text IS NULL OR regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND try_strptime(time_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
        AND (number_text IS NULL OR regexp_full_match(number_text, '[+-]?(\d+\.?\d*|\.\d+)'))
        AS accepted,
    CASE WHEN accepted THEN time_text::TIMESTAMP END AS timestamp,
    CASE WHEN accepted THEN ticker_text END AS ticker,
    CASE WHEN accepted THEN name_text END AS company_name,
    CASE WHEN accepted THEN number_text::DOUBLE END AS value
FROM texts
