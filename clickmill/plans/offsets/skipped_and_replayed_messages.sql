{{miscounted_messages}}
