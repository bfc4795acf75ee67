SELECT line_id,
       CASE WHEN coalesce(line, '') = '' THEN 'empty_line'
            WHEN NOT contains(line, chr(9)) THEN 'no_tab'
            WHEN field = '' THEN 'no_values' ELSE 'bad_number' END AS reason,
       if(reason = 'bad_number', bad_item, NULL)::INT AS bad_item
FROM itemized ANTI JOIN valid USING (line_id) WHERE line_id IS NOT NULL
