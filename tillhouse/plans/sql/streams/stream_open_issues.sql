SELECT issue, sale_id, location_name, amount FROM issues_list
