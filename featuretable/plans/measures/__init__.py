"""Quality measures from claims and resident assessments, and the scores derived from them."""
