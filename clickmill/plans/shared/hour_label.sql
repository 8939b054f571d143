(({{hour_floor}} + (time_stamp % 1000 + 1000) % 1000) // 9999 * 9999)
