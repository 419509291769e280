SELECT feed, column_name, msg_partition, msg_offset, problem,
       IF(problem = 'too_long', length(as_text), NULL)::INT AS text_length
FROM misfit_fields
WHERE problem IN ('too_long', 'overflow')
