SELECT location_name, date_trunc('month', date)::DATE AS month,
       count(*) FILTER (customer_type = 'Adult-Use') AS adult_use_tickets,
       count(*) FILTER (customer_type = 'Medical') AS medical_tickets,
       count(*) FILTER (coalesce(customer_type, '') NOT IN ('Adult-Use', 'Medical')) AS other_tickets,
       round(sum(IF(voided, 0, COLUMNS(['tax_amount', 'tax_excise', 'tax_local', 'tax_state']))
                 ::DECIMAL(28, 8)), 2)::DOUBLE,
       count(*) FILTER (list_contains(issues, 'negative_total')) AS negative_totals,
       count(*) FILTER (list_contains(issues, 'tax_math')) AS tax_math_issues,
       count(*) FILTER (list_contains(issues, 'orphan_refund')) AS orphan_refunds
FROM current_sales
LEFT JOIN (SELECT sale_id, list(issue) AS issues FROM issues_list GROUP BY ALL) USING (sale_id)
GROUP BY 1, 2
