(time_stamp - (time_stamp % 86400000 + 86400000) % 86400000)
