SELECT file_name, line_no,
       list_transform(
           regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
           lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
       ) AS fields
FROM event_lines
WHERE line_no <> 1 AND trim(line, ' ') <> ''
