"""Adjudication jobs that apply stored rules to decide which claims are paid or investigated."""
