"""Input table schemas and join keys."""

VENUE_KEY = ["venue_id"]
VENUE_DAY_KEY = ["venue_id", "service_date"]
VENUE_ARTICLE_KEY = ["venue_id", "article_code"]
VENUE_PERIOD_KEY = ["venue_id", "report_start", "report_end"]
DOCUMENT_KEY = ["venue_id", "document_id"]
WORKBOOK_KEY = ["venue_id", "source_file"]

_REPORT_DDL = """source_file string, report_start date, report_end date, report_generated_on date,
    terminal_start string, terminal_end string, turn string"""
_PROPOSAL_DDL = """proposal struct<entity: string, approved: boolean, header_row: int, day_first: boolean,
    renames: array<struct<source_name: string, target_name: string>>>"""

TABLE_SCHEMAS = {
    "tickets": f"""venue_id bigint, document_id string, ticket_date date, document_total double,
        receipt_count bigint, {_REPORT_DDL}""",
    "article_sales": f"""venue_id bigint, article_code bigint, article_name string, department_code bigint,
        department_name string, units double, amount double, {_REPORT_DDL}""",
    "reservations": """row_id bigint, venue_id bigint, reservation_date date, reservation_datetime timestamp_ntz,
        created_date date, created_datetime timestamp_ntz, status string, shift string, people bigint,
        origin string, referrer string, reservation_type string, table_no string, dining_zone string,
        entered_by string, group_name string, reference_note string, reference_code string""",
    "booking_log": """change_id bigint, booking_id bigint, venue_id bigint, changed_at timestamp_ntz,
        change_type string, booking_date string, booking_time string, people int, guest_name string,
        status string, notes string""",
    "weather_days": """venue_id bigint, weather_date date, temperature_max double, temperature_min double,
        temperature_mean double, precipitation_mm double, rain_mm double, precipitation_hours double,
        wind_speed_max double, sunshine_duration_s double""",
    "local_calendar": """entry_id bigint, venue_id bigint, kind string, start_date date, end_date date,
        title string, category string, proximity string, intensity int, expected_impact string,
        demand_direction string""",
    "sheet_rows": "venue_id bigint, source_file string, row_no int, cells array<string>",
    "text_files": f"file_id bigint, venue_id bigint, kind string, file_name string, body string, {_PROPOSAL_DDL}",
    "partner_exports": f"file_id bigint, venue_id bigint, file_name string, body string, {_PROPOSAL_DDL}",
    "bronze_fields": "entity string, target_name string, field_type string, is_required boolean",
    "receipt_pdfs": """receipt_id bigint, venue_id bigint, pdf_name string,
        words array<struct<page_no: int, x0: double, y0: double, word: string>>""",
    "reviews": """review_id bigint, venue_id bigint, platform string, author string, profile_detail string,
        contributions int, date_text string, visit_type string, price_range string, sentiment string,
        dishes_mentioned string, positive_aspects string, negative_aspects string, owner_reply string,
        review_text string""",
    "assistant_answers": """answer_id bigint, venue_id bigint, provider string, prompt_category string,
        prompt string, response_text string, simulated boolean, brand string, competitors array<string>""",
    "assistant_questions": """question_id bigint, venue_id bigint, brand string, town string,
        competitors array<string>, providers array<string>, prompt_category string, template string,
        calls array<struct<provider: string, http_status: int, reply_text: string>>""",
    "review_terms": "term string, kind string, canonical string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}
