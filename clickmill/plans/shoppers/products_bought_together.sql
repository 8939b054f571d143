{{joint_purchases}}
