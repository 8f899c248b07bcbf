SELECT * FROM health_citations
