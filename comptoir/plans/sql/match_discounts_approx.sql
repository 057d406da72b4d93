-- uses: discount_similarities
SELECT * FROM discount_similarities WHERE score >= 0.5
