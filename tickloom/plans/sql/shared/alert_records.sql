SELECT *, text_field(severity) AS severity
FROM result_records
WHERE topic = 'alerts' AND is_valid
