"""Payment fraud ring detection: groups of users linked by transfers and shared cards.

Input: `pay_users` has `user_id`, `fraud_money_transfer` (1 for confirmed fraud) and the array column `cards`;
`pay_transfers` has `from_user_id` and `to_user_id`.
"""
