SELECT patent_id, cpc_section, cpc_group, technology_area, line_no FROM primary_classification
