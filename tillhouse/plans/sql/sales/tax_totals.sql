SELECT location_name, date,
       round(sum(COLUMNS(['tax_amount', 'tax_excise', 'tax_local', 'tax_state'])::DECIMAL(28, 8)), 2)::DOUBLE,
       round(sum(IF(refunded, tax_amount, 0)::DECIMAL(28, 8)), 2)::DOUBLE AS refunded_tax,
       round(sum((tax_amount - tax_excise - tax_local - tax_state)::DECIMAL(28, 8)), 2)::DOUBLE AS unallocated_tax
FROM current_sales
WHERE NOT voided
GROUP BY location_name, date
