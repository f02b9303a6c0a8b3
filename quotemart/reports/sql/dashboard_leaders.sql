-- The market shares in the leader panel.
SELECT snapshot_date, position, share AS cap_share FROM ${daily_caps} WHERE position <= 10
