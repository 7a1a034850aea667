-- uses: unreadable_findings
SELECT source, field, value_text, count(*) AS n_values FROM unreadable_findings GROUP BY ALL
