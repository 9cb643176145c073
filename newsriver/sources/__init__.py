"""Readers that turn raw inputs (feed XML, page HTML, JSON messages and files) into rows."""
