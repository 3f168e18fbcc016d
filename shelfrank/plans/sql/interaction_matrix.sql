-- uses: decayed_interactions
SELECT *, least(log10(1 + 0.1 * views + 0.3 * carts + purchases), 2) AS interaction FROM decayed_interactions
