-- uses: report_rows
SELECT venue_id, source_file, row_no, text[1] AS document_id, number[3] AS document_amount, number[5] AS tip,
    number[7] AS document_total, tip > document_amount AS is_anomalous,
    abs(round(100 * (document_amount + tip)) - round(100 * document_total)) > 1 AS is_incoherent
FROM report_rows
WHERE dataset = 'tips' AND text[1] NOT ILIKE 'total%' AND number[3] + number[5] + number[7] IS NOT NULL
