-- The vocabulary of relations.
SELECT unnest(['FOUNDED', 'LEADS', 'WORKS_FOR', 'PLAYS_FOR', 'ACQUIRED', 'OWNS', 'INVESTED_IN', 'PARTNERED_WITH',
               'COMPETES_WITH', 'LEGAL_DISPUTE_WITH', 'DEVELOPED', 'LAUNCHED', 'CRITICIZED', 'SUPPORTED', 'DEFEATED',
               'PARTICIPATED_IN', 'LOCATED_IN', 'RELATED_TO']) AS known_label
