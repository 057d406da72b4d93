-- uses: land_xml_invoices, land_text_invoices
SELECT * FROM land_xml_invoices UNION ALL SELECT * FROM land_text_invoices
