-- Each broker record once, readable or not.
SELECT shard, message_offset, malformed, chassis_no, event_timestamp, speed, latitude, longitude
FROM decoded_messages
