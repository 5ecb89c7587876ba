-- Positions-topic messages with their values as text.
SELECT "offset", "timestamp", decode(value) AS json FROM feed_messages WHERE topic = 'transit.positions'
