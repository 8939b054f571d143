(time_stamp - (time_stamp % 3600000 + 3600000) % 3600000)
