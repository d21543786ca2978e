-- Each message identity once.
SELECT DISTINCT * FROM claim_messages
