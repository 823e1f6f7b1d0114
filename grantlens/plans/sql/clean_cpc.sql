SELECT patent_id, cpc_sequence, cpc_section, cpc_class, cpc_subclass, cpc_group, cpc_type, technology_area, line_no
FROM cpc_classifications
