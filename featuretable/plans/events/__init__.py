"""Facility events: penalties, health citations, surveys and incentive payments."""
